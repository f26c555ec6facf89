"""A model adapter for any chat client."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from guildbook.models.base import CallPolicy, ModelUnavailable
from guildbook.models.calls import Caller, call_each
from guildbook.vocabulary import HTTP_OK

ChatClient = Callable[[list[dict[str, str]]], str]


@dataclass(frozen=True)
class ChatModel:
    """Wraps a client that maps chat messages to reply text. ``connect`` creates one client per task thread."""

    name: str
    connect: Callable[[], ChatClient]

    def check(self) -> None:
        """Send one test request to verify that the model is available."""
        try:
            self.connect()([{"role": "user", "content": "Reply with the word ready."}])
        except Exception as error:
            raise ModelUnavailable(
                f"Model {self.name} did not answer a trial call: {error}"
            ) from error

    def answer(
        self, requests: DataFrame, attempt: int, policy: CallPolicy
    ) -> DataFrame:
        """Send each request's messages, omitting the system message if it is null."""
        connect = self.connect

        def create_caller() -> Caller:
            client = connect()

            def send(request: dict) -> dict:
                text_by_role = {
                    "system": request["system_message"],
                    "user": request["user_message"],
                }
                messages = [
                    {"role": role, "content": text}
                    for role, text in text_by_role.items()
                    if text is not None
                ]
                return {"http_status": HTTP_OK, "reply_text": client(messages)}

            return send

        return call_each(requests, create_caller, policy)
