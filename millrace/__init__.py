"""Config-driven PySpark SQL jobs over streams of JSON messages.

Define a job with a :class:`JobSpec`, validate it with :func:`compile_job`, and run it from a source
(:mod:`millrace.sources`) to a sink (:mod:`millrace.sinks`) with :func:`start_live`,
:func:`run_stream`, :func:`run_archive` or :func:`run_batch`.
"""

import sys

from pyspark import cloudpickle

from millrace.plans.batch import run_batch
from millrace.plans.job import Job, compile_job
from millrace.plans.spec import JobSpec, OnInvalid, Scope, SpecError
from millrace.storage import Folder
from millrace.streaming.runner import run_archive, run_stream, start_live

__all__ = [
    "Folder",
    "Job",
    "JobSpec",
    "OnInvalid",
    "Scope",
    "SpecError",
    "compile_job",
    "run_archive",
    "run_batch",
    "run_stream",
    "start_live",
]

# Pickle the Python helpers that run inside tasks by value, so executors don't need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
