"""rankweave: link analysis on Spark.

Dead-end pruning, adjacency lists and PageRank-style ranking of directed
link graphs held as tables or as edge-list text, written as DataFrame
functions that run the same on a laptop and on a cluster.
"""
