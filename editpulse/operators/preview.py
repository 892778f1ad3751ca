"""Preview the top rows of a result in the job log."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_top_rows(
    log: logging.Logger, caption: str, df: DataFrame, count_col: str, n: int
) -> None:
    """Log the top `n` rows by `count_col` without truncation. No-op unless INFO is enabled."""
    if not log.isEnabledFor(logging.INFO):
        return
    top_df = df.orderBy(F.desc(count_col), *df.columns).limit(n)
    rows = top_df.select(*[F.col(name).cast("string") for name in df.columns]).collect()
    lines = [
        df.columns,
        *[["null" if cell is None else cell for cell in row] for row in rows],
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    table = ("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)
    log.info("%s\n%s", caption, "\n".join(table))
