"""Every library module imports on its own, without the entry module or test helpers."""

from pathlib import Path
import subprocess
import sys

import shopstage

IMPORT_ALL = """
import importlib, pkgutil, sys, shopstage
names = [m.name for m in pkgutil.walk_packages(shopstage.__path__, "shopstage.")]
assert "shopstage.sinks" in names and "shopstage.plans.analytics.sales" in names
for name in names:
    importlib.import_module(name)
assert not {m.partition(".")[0] for m in sys.modules} & {"_checks", "__spark_entry__"}
"""


def test_all_modules_import_in_a_fresh_process():
    subprocess.run([sys.executable, "-c", IMPORT_ALL], cwd=Path(shopstage.__file__).parents[1], check=True)
