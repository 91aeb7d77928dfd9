"""Run a corpus command with ``python -m segmill.llm`` or ``spark-submit``."""

from segmill.llm.cli import main

if __name__ == "__main__":
    main()
