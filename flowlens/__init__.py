"""flowlens: network-flow analytics and DDoS detection as Spark DataFrame jobs.

Sub-packages: ``sources`` (flow tables and CSV lines), ``functions`` (column
expressions), ``operators`` (rollup, cleaning, sampling, scaling, kNN),
``plans`` (the registered jobs) and ``streaming`` (file-stream jobs).
"""
