"""End-to-end jobs. Each takes a session and a data folder and returns its result as a DataFrame.

Streaming jobs process all available input, using new folders under `spark.checkpoint.dir`, and return their output.
The corresponding `run_` and `start_` functions do the same in caller-supplied folders, either once or continuously.
"""
