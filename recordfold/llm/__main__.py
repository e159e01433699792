"""Entry point for `python -m recordfold.llm JOB ...`."""

from recordfold.llm.cli import main

if __name__ == "__main__":
    main()
