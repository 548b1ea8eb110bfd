from tallymill.cli.main import main

main()
