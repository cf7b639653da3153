from forecast_lake.cli import main

main()
