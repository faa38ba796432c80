import sys

from viewmeter.cli import main

sys.exit(main())
