"""``python -m fleetpulse <job> <folder>``: see :mod:`fleetpulse.cli`."""

from fleetpulse.cli import main

main()
