"""Run CLI commands in the test Spark session."""

from chromatally import cli


def run(spark, *args):
    """Run a command and return its exit status."""
    options = cli.parse_args(list(map(str, args)))
    return options.command(spark, options)
