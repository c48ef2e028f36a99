import sys

from quotelake.cli.main import run_program

sys.exit(run_program())
