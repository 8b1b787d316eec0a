from trialyard.cli import main

main()
