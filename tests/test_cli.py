"""End-to-end CLI tests, from publishing to serving."""

from datetime import UTC, datetime, timedelta

import pytest
from spendwatch.cli import build_parser, main, resolve_topic
from spendwatch.plans.catalog import discover_jobs
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.topics import KafkaTopic
from tests.builders import DAY_SECONDS, timestamp_at, make_df, make_payment
from tests.compare import collect_rows, collect_column

# Three baseline payments, followed in a later run by an outlier with a z-score of 8.
BASELINE_THEN_OUTLIER_BATCHES = [
    [make_payment(1, 10.0), make_payment(2, 20.0), make_payment(3, 30.0)],
    [make_payment(60, 100.0)],
]


def publish_and_process(folder, batches=BASELINE_THEN_OUTLIER_BATCHES, extra_args=()):
    topic = (folder / "topic").path
    output = (folder / "output").path
    for batch_index, batch in enumerate(batches):
        archive = folder / f"archive{batch_index}"
        (archive / "transactions").write_rows(make_df(folder.spark, batch).coalesce(1))
        main(["publish", archive.path, topic])
        main(["process", topic, output, "--once", *extra_args])
    return output


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


@pytest.mark.parametrize(
    "line, option, expected",
    [
        ("threshold_sweep data --thresholds 2 3.5", "thresholds", [2.0, 3.5]),
        ("apply_retention data --keep 36h", "keep", timedelta(hours=36)),
        (
            "anomaly_kpis data --now 2024-05-01T00:00Z",
            "now",
            datetime(2024, 5, 1, tzinfo=UTC),
        ),
        ("dashboard_refresh data --user-id 007", "user_id", "007"),
        ("recent_metrics data", "limit", 500),
    ],
)
def test_options_use_job_parameter_types_and_defaults(line, option, expected):
    assert getattr(build_parser().parse_args(line.split()), option) == expected


def test_rejects_duration_without_unit():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["process", "topic", "output", "--trigger", "10"])


def test_parses_servers_and_topic_from_kafka_url(spark):
    # Placeholder brokers; no connection is made.
    servers = "one.invalid:9092,two.invalid:9092"
    assert resolve_topic(spark, f"kafka://{servers}/paid") == KafkaTopic(
        spark, servers, "paid"
    )
    assert resolve_topic(spark, f"kafka://{servers}").name == "transactions"


def test_high_threshold_detects_first_injected_outlier_per_user(spark, folder):
    """A user's first outlier inflates the baseline variance, masking subsequent outliers."""
    data_dir = (folder / "data").path
    report_path = (folder / "quality").path
    main(
        [
            "generate",
            data_dir,
            "--users",
            "20",
            "--per-user",
            "500",
            "--spacing",
            "0.02s",
        ]
    )
    main(["threshold_sweep", data_dir, "--thresholds", "20", "--save", report_path])
    outliers_df = Dataset(spark, data_dir).transactions().where("injected_anomaly")
    outlier_user_count = len(set(collect_column(outliers_df, "user_id")))
    confusion_matrix_df = spark.read.parquet(report_path).select("tp", "fp", "fn", "tn")
    assert collect_rows(confusion_matrix_df) == [
        (outlier_user_count, 0, 6 - outlier_user_count, 9_994)
    ]


@pytest.mark.parametrize(
    "scoring, scores", [("five-minute", [8.0]), ("stateful", []), ("newest-window", [])]
)
def test_only_five_minute_scoring_flags_outlier_in_sparse_payments(
    spark, folder, scoring, scores
):
    sparse_payments = [make_payment(60 * step, 10.0 * step) for step in (1, 2, 3)]
    batches = [
        sparse_payments,
        [make_payment(240, 100.0), make_payment(400, 1.0, "other")],
    ]
    results = Dataset(
        spark, publish_and_process(folder, batches, ["--scoring", scoring])
    )
    assert collect_column(results.anomalies(), "z_score") == scores
    assert not results.metrics().isEmpty()


def test_processor_resumes_after_partitions_expire(spark, folder, capsys):
    output = publish_and_process(folder)
    resume_second = 9 * DAY_SECONDS
    main(["expire", output, "--now", timestamp_at(resume_second).isoformat()])
    assert f"{output}/anomalies/utc_date=2024-01-01" in capsys.readouterr().out.split()
    (folder / "later" / "transactions").write_rows(
        make_df(spark, [make_payment(resume_second, 9_000.0)])
    )
    main(["publish", (folder / "later").path, (folder / "topic").path])
    main(["process", (folder / "topic").path, output, "--once"])
    results = Dataset(spark, output)
    assert (results.metrics().count(), results.anomalies().count()) == (30, 0)
    with pytest.raises(ValueError, match="does not hold"):
        main(["expire", folder.path])
