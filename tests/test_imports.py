"""Every module imports without a running Spark session (no columns built at import)."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    code = (
        "import pkgutil, importlib, fleetlens\n"
        "for m in pkgutil.walk_packages(fleetlens.__path__, 'fleetlens.'):\n"
        "    importlib.import_module(m.name)\n"
        "from pyspark import SparkContext\n"
        "assert SparkContext._active_spark_context is None\n"
    )
    result = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr[-2000:]
