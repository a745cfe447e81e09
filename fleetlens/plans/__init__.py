"""Query jobs: each takes ``(spark, data_dir)``, reads the recorded tables there
and returns its result as a DataFrame.  Jobs that write tables put them in a
fresh folder under the session's shared ``spark.checkpoint.dir`` unless an
``out_dir`` is given, and return what was written, read back."""
