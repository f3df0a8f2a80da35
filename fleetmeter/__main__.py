"""Entry point for ``python -m fleetmeter`` and ``spark-submit``."""

from fleetmeter.cli import main

main()
