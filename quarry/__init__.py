"""quarry: Spark-native analytics and machine-learning jobs over purchase feeds,
film ratings, user profiles, retail and credit records, web-page statistics,
text snippets, shopping baskets, labelled-point feeds, topic feeds and sensor
readings.

Layout:
  sources    declared table schemas, readers for tables and delimited text, sinks
  functions  column expressions (parsing, coding, hashing, dates)
  operators  DataFrame -> DataFrame building blocks (cleaning, profiling,
             ranking and splits, features, models, evaluation)
  plans      the jobs: one function per job taking (spark, input_dir)
  streaming  Structured Streaming jobs with checkpointed, restartable sinks
"""

__version__ = "0.1.0"
