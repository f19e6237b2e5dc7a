"""Job reporting through the `fangrid` logger at INFO level.

Reports are enabled by default and go to stderr until the application configures its own logging. To disable them and
skip the Spark jobs they trigger, raise the log level: `report.log.setLevel(logging.WARNING)`.
"""

import logging

from pyspark.sql import DataFrame

from fangrid.sources.tally import RowCounter

log = logging.getLogger("fangrid")
log.setLevel(log.level or logging.INFO)

_fallback_handler = logging.StreamHandler()
_fallback_handler.addFilter(
    lambda _: log.handlers == [_fallback_handler] and not logging.getLogger().handlers
)
log.addHandler(_fallback_handler)


def is_enabled() -> bool:
    """Return True unless reporting has been disabled."""
    return log.isEnabledFor(logging.INFO)


def figures(title: str, **metrics: object) -> None:
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def log_row_counts(title: str, **tables: DataFrame | RowCounter) -> None:
    if is_enabled():
        figures(title, **{name: table.count() for name, table in tables.items()})


def schema(title: str, df: DataFrame) -> None:
    if is_enabled():
        log.info("%s:\n%s", title, df.schema.treeString().rstrip())


def log_preview(title: str, df: DataFrame, num_rows: int = 20) -> None:
    """Log the first `num_rows` rows of `df` as a text table."""
    if is_enabled():
        table = [
            df.columns,
            *([str(value) for value in row] for row in df.take(num_rows)),
        ]
        widths = [max(map(len, column)) for column in zip(*table)]
        lines = ("  ".join(map(str.ljust, row, widths)).rstrip() for row in table)
        log.info("%s:\n%s", title, "\n".join(lines))
