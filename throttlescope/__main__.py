from throttlescope.cli import main

main()
