"""Command line: ``python -m flowlens.cli <flow folder> <count per class>``.

Runs the detection job over a folder of headerless flow CSV files and prints
the number of test rows, the number predicted correctly and the accuracy.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from flowlens.plans.ingest import detect_from_folder


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="folder (or glob) of headerless flow CSV files")
    parser.add_argument("count", type=int, help="largest number of rows kept per class")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("flowlens-detect").getOrCreate()
    row = detect_from_folder(spark, args.folder, args.count).collect()[0].asDict()
    print(json.dumps(row))
    return row


if __name__ == "__main__":
    main()
