import pytest

from vialflow.llm.__main__ import JOBS, main


def test_job_writes_output(spark, sample, target):
    main(f"document-fingerprints --source {sample} --output {target}".split())
    texts = spark.read.parquet(f"{sample}/documents.parquet").select("text")
    fingerprints = spark.read.parquet(target).select("fingerprint")
    assert (fingerprints.count(), fingerprints.distinct().count()) == (
        texts.count(),
        texts.distinct().count(),
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)
