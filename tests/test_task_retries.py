"""Jobs give the same result when tasks fail and are retried (lost work recomputed)."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = r'''
import os, sys
from pyspark.sql import functions as F
from pyspark.sql.functions import udf
from pyspark import TaskContext
from immolens.session import build_session
from immolens.plans import transactions as tx
from immolens.sources.landing import SALES, read_landed

spark = build_session("local[2,3]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": sys.argv[2]})
spark.conf.set("immolens.output.dir", sys.argv[3])
spark.sparkContext.setLogLevel("OFF")


@udf("boolean")
def fail_first_attempt(_):
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0:
        raise RuntimeError("injected task failure for the test")
    return True


raw = read_landed(spark, sys.argv[1], SALES).repartition(3)
clean = {r.dept: (r.nb_transactions, round(r.prix_m2_moyen or 0, 6))
         for r in tx.dept_price_summary(tx.clean_transactions(raw)).collect()}
flaky = raw.where(fail_first_attempt(F.col("commune")))
lines = tx.clean_transactions(flaky)
again = {r.dept: (r.nb_transactions, round(r.prix_m2_moyen or 0, 6))
         for r in tx.dept_price_summary(lines).collect()}
ids = lines.select("id").collect()
assert clean == again, "results differ after retries"
assert len(ids) == len({r.id for r in ids}), "ids repeated after retries"
print("RETRIES-OK", len(clean))
'''


def test_results_survive_task_retries(small_dir):
    work = tempfile.mkdtemp(prefix="retries-")
    script = os.path.join(work, "run.py")
    with open(script, "w") as f:
        f.write(SCRIPT)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    proc = subprocess.run([sys.executable, script, small_dir, os.path.join(work, "cp"),
                           os.path.join(work, "out")],
                          capture_output=True, text=True, timeout=300, env=env, cwd=work)
    assert "RETRIES-OK" in proc.stdout, proc.stderr[-3000:]
