"""accesslens: Spark-native access-log analytics."""
