"""Tests for physical plan properties required to scale to large inputs."""

import re
from pathlib import Path

import pytest

import vigilog
from vigilog.catalog import QUERIES


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["parse_access_log_utc", "parse_sshd_envelope", "clean_auth_logs"]
)
def test_parsing_evaluates_regex_once_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_replace(") == 1
    assert "Exchange" not in plan


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("brute_force_sources")
    assert "EqualTo(action,Failed Login)" in plan
    assert "message" not in plan
    assert "url" not in plan_of("traffic_timeline")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("busiest_hours")
    assert "row_number(), 10, Partial" in plan_of("top_talkers_daily")


def find_modules_matching(pattern: str) -> list[Path]:
    package_dir = Path(vigilog.__file__).parent
    return [
        module.relative_to(package_dir)
        for module in package_dir.rglob("*.py")
        if re.search(pattern, module.read_text())
    ]


def test_library_avoids_non_scalable_spark_apis():
    assert (
        find_modules_matching(
            r"localCheckpoint|crossJoin|toPandas|toLocalIterator|\.rdd\b|\budf\b"
        )
        == []
    )


def test_only_llm_package_runs_python_on_executors():
    assert {
        module.parts[0] for module in find_modules_matching("_udf|InPandas|InArrow")
    } <= {"llm"}
