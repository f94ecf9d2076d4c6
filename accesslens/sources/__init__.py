"""Line sources: log files, text columns of tables and stored tables."""
