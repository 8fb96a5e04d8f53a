from rosterlink.cli import main

main()
