"""The jobs and reports of a quiz service, built on the library.

Every public function takes a session and the folder that holds the service's tables, and returns
its result as a DataFrame.
"""
