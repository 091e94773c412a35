"""Running text models over columns, and small offline models that serve when none is supplied.

The offline models are baselines: they keep the pipeline complete, and do not match pretrained ones in quality.
"""
