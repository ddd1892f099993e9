from pathlib import Path

import pytest

from rekindle import DEFAULT_RULES, DEFAULT_SCORECARD
from rekindle.config import load_config
from rekindle.errors import ConfigError


def load_config_from_text(tmp_path: Path, text: str):
    (tmp_path / "settings.toml").write_text(text)
    return load_config(str(tmp_path / "settings.toml"))


def test_example_config_matches_defaults():
    config = load_config(str(Path(__file__).parents[1] / "rekindle.example.toml"))
    assert (config.rules, config.scorecard) == (DEFAULT_RULES, DEFAULT_SCORECARD)
    assert config.tables["member_records"].columns["id"] == "member_no"


def test_rules_and_labels_can_be_overridden(tmp_path):
    config = load_config_from_text(
        tmp_path, "[rules]\nyes_spellings = ['Y']\n[scorecard]\nclv_labels = ['S', 'L']"
    )
    assert config.rules.yes_spellings == ("Y",)
    assert [
        feature.labels for feature in config.scorecard.features if feature.labels
    ] == [("S", "L")]


@pytest.mark.parametrize(
    "text",
    [
        "worksapce = 'x'",
        "not toml",
        "[rules]\nbilling_month = 3",
        "[scorecard.weights]\nd1_severity = 1",
        "[sheets]\nclv = 'only one.csv'",
        "[tables.members]\nfile = 'x.csv'",
        "[tables.holdings]\ndatabase = 'undeclared'",
    ],
)
def test_rejects_invalid_config(tmp_path, text):
    with pytest.raises(ConfigError):
        load_config_from_text(tmp_path, text)


def test_reads_table_from_configured_file(spark, tmp_path):
    (tmp_path / "plans.csv").write_text(
        "id,capitalized,maturity_date,load_date\n007,1.50,,2026-07-01\n"
    )
    config = load_config_from_text(
        tmp_path, f"[tables.member_plans]\nfile = '{tmp_path}/plans.csv'"
    )
    assert config.open_sources(spark)["member_plans"].first().id == "007"


def test_file_source_supports_column_mapping_and_extra_columns(spark, tmp_path):
    (tmp_path / "plans.csv").write_text(
        "load_date,Note,Value (net),ID,maturity_date\n2026-07-01,x,1.50,007,\n"
    )
    settings = f"[tables.member_plans]\nfile = '{tmp_path}/plans.csv'\ncolumns = {{ capitalized = 'Value (net)' }}"
    plan = (
        load_config_from_text(tmp_path, settings)
        .open_sources(spark)["member_plans"]
        .first()
    )
    assert (plan.id, plan.capitalized, plan.load_date.month) == ("007", 1.5, 7)


def test_database_url_env_var_is_required(spark, tmp_path):
    settings = "[databases.main]\nurl_variable = 'NOT_SET_HERE'\n[tables.holdings]\ndatabase = 'main'"
    config = load_config_from_text(tmp_path, settings)
    with pytest.raises(ConfigError, match="NOT_SET_HERE"):
        config.open_sources(spark)
