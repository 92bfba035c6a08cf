from hamgam.cli import main

main()
