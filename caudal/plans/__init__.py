"""The batch jobs, by subject.

Each module has functions from DataFrames to DataFrames that do the work, and jobs that take a session
and a data folder. A job that stores tables also takes ``out_dir``. Where SQL can state a job's result,
a file named after the job lies beside it, and the tests hold the two against each other.
"""
