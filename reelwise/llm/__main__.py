"""Entry point for ``python -m reelwise.llm`` and ``spark-submit``."""

from reelwise.llm.cli import main

if __name__ == "__main__":
    main()
