"""Run one job and print its result: ``python -m chatlens <job> <root> [name=value ...]``.

``rows`` is the number of rows to print; all other names are parameters of the job.
``as_of=today`` ends a window today.
"""

from __future__ import annotations

import inspect
import sys

from chatlens import jobs
from chatlens.session import local_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and list(inspect.signature(job, follow_wrapped=False).parameters)[:2] == ["spark", "root"]
    )


def parse_options(words: list[str]) -> dict[str, int | float | str | None]:
    """Parameters given as ``name=value``: numbers where the value is one, ``today`` as None."""
    options: dict[str, int | float | str | None] = {}
    for word in words:
        name, given, value = word.partition("=")
        if not given:
            raise ValueError(f"expected name=value, got {word!r}")
        options[name.replace("-", "_")] = None if value == "today" else value
        for kind in (float, int):
            try:
                options[name.replace("-", "_")] = kind(value)
            except ValueError:
                pass
    return options


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in job_names():
        print("usage: python -m chatlens <job> <root> [name=value ...]\njobs: " + ", ".join(job_names()))
        return 2
    options = parse_options(argv[2:])
    rows = options.pop("rows", 20)
    getattr(jobs, argv[0])(local_session(), argv[1], **options).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
