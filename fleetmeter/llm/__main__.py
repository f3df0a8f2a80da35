"""CLI for corpus jobs: ``python -m fleetmeter.llm list`` or ``... JOB DATA_DIR [options]``."""

from fleetmeter.cli import main
from fleetmeter.llm import jobs

if __name__ == "__main__":
    main(subjects={"Training corpora": [jobs]})
