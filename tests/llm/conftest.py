import pytest

from starcast.llm import line_dedup, passage_dedup

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
