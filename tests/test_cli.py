from __future__ import annotations

from datetime import date

import pytest

from fundlake import cli
from fundlake.catalog import get_all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
