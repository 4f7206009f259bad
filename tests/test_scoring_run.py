"""End-to-end tests for the main job."""

import numpy as np
import pandas as pd
import pytest

from clickloom.__main__ import main
from clickloom.operators.logs import union_logs
from clickloom.queries.counts import CLICK_COUNTS_SQL
from clickloom.sources.storage import invalidate_manifest


def test_cli_writes_query_result(spark, odd_tables, tmp_path, capsys):
    main(["query", "logs.class_balance", odd_tables, "--output", str(tmp_path)])
    assert "keep_rate" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/class_balance").count() == 2
