from shardwake.cli import main

main()
