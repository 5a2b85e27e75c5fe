"""Reading and writing the crawl state and its inputs."""
