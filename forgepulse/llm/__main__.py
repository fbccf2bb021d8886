"""Run a corpus job: `python -m forgepulse.llm --help`."""

from forgepulse.cli import main
from forgepulse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
