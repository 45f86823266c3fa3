"""CLI entry point for the corpus jobs."""

from shelfcast import cli, llm
from shelfcast.llm import jobs

if __name__ == "__main__":
    cli.main(parser=cli.build_parser(llm, [jobs], streams={}))
