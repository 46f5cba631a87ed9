"""End-to-end tests for the pipeline, restart recovery and the CLI."""

import numpy as np
import pytest

from ludorank import cli
from ludorank.sources.store import Table
from tests.tables import comment

SMALL_MODEL_PARAMS = {"rank": 2, "iterations": 1}


def test_cli_prints_help_for_every_job(capsys):
    for job_name in cli.all_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([job_name, "--help"])
        assert "--data" in capsys.readouterr().out
