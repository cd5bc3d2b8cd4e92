"""Ordered, multi-step write workflows shared by batch and streaming jobs.

Each step commits its result under a tag, and the next step reads the committed data. Rerunning a
workflow with the same tag is therefore idempotent: it resumes without repeating completed steps.
"""
