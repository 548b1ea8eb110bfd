"""``python -m tallymill.llm JOB DATA_DIR``: every corpus job as a command."""

from tallymill.cli.main import main
from tallymill.llm.catalog import JOBS

main(commands=JOBS, program="tallymill.llm")
