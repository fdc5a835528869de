"""Each job with a reference statement returns exactly the statement's rows."""

import os

import pytest

from compare import assert_same_rows, duck
from innkeep.plans.reference_sql import available, statement
from jobs import JOBS_WITH_SQL

FOLDERS = ["sf0.001", "odd"]


def test_every_statement_has_a_job():
    assert set(available()) == set(JOBS_WITH_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_job_matches_statement(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(JOBS_WITH_SQL[name](spark, base), duck(base, statement(name)))
