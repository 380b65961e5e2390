"""Named streaming queries over a folder of tables.

Each query reads its table's files as a stream, runs the streaming job
until everything available is processed, and returns the job's output
table. Checkpoints and outputs go to a fresh folder under the session's
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.validation import CLEAN, REJECTED
from pricewright.schemas import LANDED_PRODUCT, PRICE
from pricewright.session import scratch_path
from pricewright.sources.tables import read_table, stream_glob
from pricewright.streaming import followed_changes, prices
from pricewright.schemas import PRODUCT_CHANGE
