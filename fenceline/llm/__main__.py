"""Entry point for ``python -m fenceline.llm``, which runs a document processing job."""

from fenceline.cli import main
from fenceline.llm import jobs

if __name__ == "__main__":
    main(packages=[jobs])
