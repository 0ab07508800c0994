"""Approximate sampling that avoids a full table scan."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_rows(df: DataFrame, fraction: float, files: int) -> DataFrame:
    """Sample up to about ``fraction`` of the rows, reading about ``files`` files if the table has many more.

    ``DataFrame.sample`` alone scans every row. A filter on the file path prunes the file listing,
    so the other files are never opened.
    """
    file_ratio = len(df._jdf.inputFiles()) // files
    if file_ratio > 1:
        try:
            file_path = df.metadataColumn("_metadata")["file_path"]
        except AnalysisException:
            # Aggregated or joined rows have no single source file.
            return df.sample(fraction, seed=0)
        df = df.filter(xxhash64(file_path) % file_ratio == 0)
        fraction = min(1.0, fraction * file_ratio)
    return df.sample(fraction, seed=0)
