import sys

from triplake.cli import main

main(sys.argv[1:])
