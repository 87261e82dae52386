import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from ablift.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def samples_df(spark, groups):
    """Per-user samples from {(experiment, metric): (A values, B values)}."""
    rows = []
    uid = 0
    for (exp, metric), (a, b) in groups.items():
        for arm, values in ((0, a), (1, b)):
            for v in values:
                uid += 1
                rows.append((exp, metric, uid, arm, float(v)))
    return spark.createDataFrame(rows, "experiment string, metric string, user_id long, arm int, value double")
