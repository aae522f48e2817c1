"""Graph analytics on discussion-forum dumps, as Spark DataFrame jobs.

Cleans monthly post and comment dumps, builds the monthly reply graph between
users and the similarity graph between communities, ranks users by influence,
and answers user and community searches from the compiled tables.
"""
