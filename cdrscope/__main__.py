"""Command line for the two feature jobs, for use with spark-submit.

    spark-submit --py-files cdrscope.zip -m cdrscope geo -i <input> -o <output>
    python -m cdrscope behaviour -i <input> -o <output> [--input-format parquet]

The input is a folder of delivered call-record files; the output is a new
folder of header CSV files (the job fails if it exists).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cdrscope.plans import jobs

JOBS = {
    "geo": jobs.write_geo_clusters,
    "behaviour": jobs.write_behaviour_clusters,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cdrscope", description="Subscriber feature jobs")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("-i", "--input", required=True, help="delivered call records (local, hdfs:// or s3a://)")
    parser.add_argument("-o", "--output", required=True, help="output folder; must not exist")
    parser.add_argument("--input-format", choices=["csv", "parquet"], default="csv")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cdrscope-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.input, args.output, args.input_format)


if __name__ == "__main__":
    main()
