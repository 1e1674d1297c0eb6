"""Parameter searches on the smallest shipped tables: keys, sizes and records; their models are checked by laws elsewhere."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from rectune.operators import splits
from rectune.operators.factorization import AlsParams
from rectune.operators.sinks import read_published
from rectune.plans import spend_jobs
from tests.oracle import duckdb_over


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def accepted(folder):
    return duckdb_over(folder).execute(f"{spend_jobs._WITH} SELECT dataset, side, file, line_no, user_id, item_id, rating FROM spend_accepted").df()


def _warm(test, train):
    return int((test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)).sum())


def test_number_of_folds():
    assert [splits.block_folds(n, 4) for n in (3, 4, 7, 12, 13)] == [0, 3, 6, 3, 4]


def test_block_counts_follow_the_data():
    assert AlsParams().sized(10).num_user_blocks == 2 and AlsParams().sized(10**9).num_user_blocks > 100
    assert AlsParams(num_user_blocks=3).sized(10**9).num_user_blocks == 3
