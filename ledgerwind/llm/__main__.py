"""Entry point for `python -m ledgerwind.llm`."""

from ledgerwind.llm.cli import main

if __name__ == "__main__":
    main()
