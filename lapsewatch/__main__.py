"""Run one named job: ``python -m lapsewatch JOB TABLES_DIR [OUT_DIR]``.

Prints the first rows, or writes the result as Parquet to ``OUT_DIR``.
"""

from __future__ import annotations

import sys

from lapsewatch import jobs
from lapsewatch.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not hasattr(jobs, argv[0]):
        names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                       and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)
        print(__doc__.strip(), "\n\njobs:", ", ".join(names))
        return 2
    spark = build_session()
    result = getattr(jobs, argv[0])(spark, argv[1])
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
