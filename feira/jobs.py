"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feira import streaming
from feira.plans import gold, ingest, marts, migrations, publishing, quality, segments
from feira.plans.end_to_end import raw_to_gold_run

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, dict[str, Job]] = {
    "end_to_end": {raw_to_gold_run.__name__: raw_to_gold_run},
    **{
        package.__name__.rpartition(".")[2]: {
            name: getattr(package, name) for name in package.__all__
        }
        for package in (
            ingest,
            publishing,
            quality,
            migrations,
            marts,
            gold,
            segments,
            streaming,
        )
    },
}

JOBS: dict[str, Job] = {
    name: job for jobs in JOBS_BY_CATEGORY.values() for name, job in jobs.items()
}
