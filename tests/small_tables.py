"""Small tables that the tests make up."""


def edges_df(spark, pairs, dtype="string"):
    return spark.createDataFrame(pairs, f"src {dtype}, dst {dtype}")
