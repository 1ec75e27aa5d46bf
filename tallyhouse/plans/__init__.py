"""Runnable jobs. Each takes a SparkSession and a source, and returns its result as a DataFrame.

Jobs that publish output also take a target, which defaults to a new trial warehouse. Table
maintenance jobs take a target and no source. Each job module has a companion ``_sql`` module with
reference SQL for the expected output of its jobs or their ``rehearsals``, used only by the tests.
"""
