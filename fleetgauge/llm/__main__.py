from fleetgauge.llm.cli import main

main()
