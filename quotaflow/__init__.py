"""quotaflow: candidate-list and seat-allocation analytics on Spark.

The library turns landing data of an election crawler (district code
workbooks, seat allocation workbooks, seat pages and recorded responses of
the candidate-list endpoint) into clean district, seat and candidate tables,
and reports for every party list whether it meets the 30% women requirement.

Every job is a function from DataFrames (or a SparkSession and paths) to a
DataFrame, so Catalyst plans and optimises the whole chain.
"""

__version__ = "0.1.0"
