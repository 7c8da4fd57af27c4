from thermoflow.cli import main

main()
