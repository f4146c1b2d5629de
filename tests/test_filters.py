"""Parameter parsing and the conventional-commit pattern."""

import pytest

from repopulse.functions.columns import is_commit_type
from repopulse.functions.filters import ActivityFilter


@pytest.mark.parametrize("message", ["feat: a", "feat:a", "FEAT(api): a", "feat(a) b (c): d", "feat(x\ry): a"])
def test_feat_matches(spark, message):
    assert spark.createDataFrame([(message,)], "message STRING").select(is_commit_type("feat")).first()[0]


@pytest.mark.parametrize(
    "message",
    ["feat(): a", "feat!: a", "feat(api)!: a", " feat: a", "feature: a", "x\nfeat: a", "feat(a\nb): c", None],
)
def test_feat_rejects_near_misses(spark, message):
    assert not spark.createDataFrame([(message,)], "message STRING").select(is_commit_type("feat")).first()[0]


def test_zero_is_a_real_project_id():
    assert ActivityFilter.of(project_id="0").project_id == 0


def test_empty_parameters_mean_no_constraint():
    assert ActivityFilter.of(project_id="", username="", date_from="", date_to="") == ActivityFilter()


@pytest.mark.parametrize("bad", [{"project_id": "12abc"}, {"date_from": "2024-3-1"}, {"date_to": "2024-02-30"}])
def test_malformed_parameters_raise(bad):
    with pytest.raises(ValueError):
        ActivityFilter.of(**bad)


def test_unknown_commit_type_raises():
    with pytest.raises(ValueError):
        is_commit_type("perf")
