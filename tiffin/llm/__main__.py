"""Run one corpus job and write its result as Parquet."""

import argparse
import inspect

from tiffin.llm import jobs
from tiffin.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}

parser = argparse.ArgumentParser(prog="python -m tiffin.llm", description=__doc__)
parser.add_argument("job", choices=JOBS)
parser.add_argument("--input", required=True, help="a folder with the corpus tables")
parser.add_argument(
    "--output",
    required=True,
    help="a new folder; the result goes to <job>.parquet in it",
)
arguments = parser.parse_args()

job = JOBS[arguments.job]
options = (
    {"output_dir": arguments.output}
    if "output_dir" in inspect.signature(job).parameters
    else {}
)
job(build_session(), arguments.input, **options).write.parquet(
    f"{arguments.output}/{arguments.job}.parquet"
)
