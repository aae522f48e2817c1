"""Invariants of the graphs and ranks on the landed tables, and restarts of streaming jobs."""

from __future__ import annotations

import os
import tempfile

from conftest import data_root


def test_data_root_has_every_scale():
    for scale in ("sf0.001", "sf0.01", "sf0.1", "odd"):
        assert os.path.isdir(os.path.join(data_root(), scale))
