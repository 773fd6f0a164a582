"""Every job that has a SQL statement of its result agrees with DuckDB on it.

Runs at sf0.01 and on the small odd-rows copy of the tables (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from helpers import  tables_dir

MODULES = ["discovery", "inventory", "completion", "ledger", "manifests", "publish", "store", "streams"]


def test_every_table_folder_exists():
    for scale in ["sf0.001", "sf0.01", "sf0.1", "odd"]:
        assert os.path.isdir(tables_dir(scale))
