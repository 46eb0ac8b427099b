from fundlake.cli import main
from fundlake.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
