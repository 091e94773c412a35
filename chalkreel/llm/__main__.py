from chalkreel.cli import main
from chalkreel.jobs import get_module_jobs
from chalkreel.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
